SELECT description,
       trim(regexp_replace(description, '[[:space:]]+', ' ', 'g'), ' ')
           .regexp_replace('[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g')
           .regexp_replace('\+[0-9][0-9() .-]{6,}[0-9]', '[PHONE]', 'g')
           .regexp_replace('([0-9][ .()-]?){9,14}[0-9]', '[PHONE]', 'g')
           .regexp_replace('(?i:signed for by) +[A-Za-z][A-Za-z .''-]{1,40}', 'signed for by [NAME]', 'g')
           .regexp_replace('(?i:signed by) +[A-Za-z][A-Za-z .''-]{1,40}', 'signed by [NAME]', 'g')
           .regexp_replace('(?i:received by) +[A-Za-z][A-Za-z .''-]{1,40}', 'received by [NAME]', 'g')
           .regexp_replace('(?i:recipient) *[:：-] *[A-Za-z][A-Za-z .''-]{1,40}', 'recipient: [NAME]', 'g')
           .regexp_replace('(?i:consignee) *[:：-] *[A-Za-z][A-Za-z .''-]{1,40}', 'consignee: [NAME]', 'g')
           .regexp_replace('(?i:receiver) *[:：-] *[A-Za-z][A-Za-z .''-]{1,40}', 'receiver: [NAME]', 'g')
           .regexp_replace('签收人 *[:：-]? *[一-龥·]{2,10}', '签收人：[NAME]', 'g')
           .regexp_replace('收件人 *[:：-]? *[一-龥·]{2,10}', '收件人：[NAME]', 'g')
           .regexp_replace('联系人 *[:：-]? *[一-龥·]{2,10}', '联系人：[NAME]', 'g')
           .regexp_replace('姓名 *[:：-]? *[一-龥·]{2,10}', '姓名：[NAME]', 'g')
           .regexp_replace('(?i:delivery address) *[:：-]? *[^,;，；]{3,100}', 'delivery address: [ADDRESS]', 'g')
           .regexp_replace('(?i:address) *[:：-]? *[^,;，；]{3,100}', 'address: [ADDRESS]', 'g')
           .regexp_replace('详细地址 *[:：-]? *[^,;，；]{3,100}', '详细地址：[ADDRESS]', 'g')
           .regexp_replace(
               '[0-9]{1,6} +[A-Za-z0-9 .''-]{2,60} +'
               || '(?i:street|st|road|rd|avenue|ave|lane|ln|drive|dr|boulevard|blvd|way|court|ct)([ ,.;]|$)',
               '[ADDRESS]', 'g')
           .regexp_replace(
               '[一-龥]{2,}(省|市|区|县|镇|街道|路|街|巷|弄)[一-龥A-Za-z0-9-]{0,30}[0-9一二三四五六七八九十百]+号',
               '[ADDRESS]', 'g') AS description_masked
FROM (SELECT DISTINCT description FROM track_points)
